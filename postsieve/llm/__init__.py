"""Operators that turn raw documents, web pages and chats into training data for language models.

All operators follow three conventions. Null text is treated as an empty string. Output columns
overwrite input columns of the same name, and other columns pass through. Where order matters, null
IDs sort as the largest value.
"""
