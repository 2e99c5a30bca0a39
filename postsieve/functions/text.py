"""Column functions for cleaning and tokenizing post text."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace. Java's \s excludes the no-break spaces, U+0085 and U+001C to U+001F.
_WHITESPACE_CHARS = r"\x09-\x0d\x1c-\x20\x85\p{Z}"
SPACE = f"[{_WHITESPACE_CHARS}]"
NON_SPACE = f"[^{_WHITESPACE_CHARS}]"

# Cleaning produces tokens; the classifier only uses those that also match the term pattern.
TOKEN_PATTERN = "[a-z0-9]+"
TERM_PATTERN = "[a-z0-9]{2,}"


@dataclass(frozen=True)
class Markup:
    """Social media markup, defined by a regex ``pattern`` and its literal prefix, ``lead``.

    Most texts have no match, so a substring check for the prefix runs before the regex.
    The methods evaluate ``text`` more than once: pass a column, not an expensive expression.
    """

    pattern: str
    lead: str

    def strip(self, text: Column | str) -> Column:
        """Replace each match in ``text`` with a single space."""
        stripped = F.regexp_replace(text, self.pattern, " ")
        return F.coalesce(F.when(self.may_occur(text), stripped), text)

    def find(self, text: Column | str) -> Column:
        """Return all matches in order, including duplicates, or an empty array for null input."""
        matches = F.regexp_extract_all(text, F.lit(self.pattern), 0)
        return F.when(self.may_occur(text), matches).otherwise(F.array())

    def may_occur(self, text: Column | str) -> Column:
        """Check for the prefix, as a cheap prefilter with no false negatives."""
        return F.contains(text, F.lit(self.lead))


# Patterns that cleaning replaces with a space.
URL = Markup(f"http{NON_SPACE}+", lead="http")
HASHTAG = Markup(f"#{NON_SPACE}+", lead="#")
MENTION = Markup("@[a-zA-Z0-9_]+", lead="@")
RETWEET_MARKER = Markup(f"RT{SPACE}", lead="RT")
NON_ALPHANUMERIC = "[^a-zA-Z0-9]"

# Markup that cleaning removes from the lowercased text, in this order.
REMOVED_MARKUP = (URL, HASHTAG, MENTION)


def strip_non_alphanumeric(text: Column | str) -> Column:
    """Replace every character that is not an ASCII letter or digit with a space."""
    return F.regexp_replace(text, NON_ALPHANUMERIC, " ")


def tokenize(text: Column | str) -> Column:
    """Split ``text`` into tokens on whitespace."""
    return F.regexp_extract_all(text, F.lit(f"{NON_SPACE}+"), 0)


def tokens(lower_text: Column | str) -> Column:
    """Compute ``tokenize(strip_non_alphanumeric(...))`` on lowercased text in a single pass."""
    return F.regexp_extract_all(lower_text, F.lit(TOKEN_PATTERN), 0)


def is_token(word: Column | str) -> Column:
    """Check whether cleaning can produce ``word`` as a single token."""
    return F.rlike(word, F.lit(rf"\A{TOKEN_PATTERN}\z"))


def join_tokens(words: Column | str) -> Column:
    """Join tokens with single spaces, returning an empty string if there are none."""
    return F.trim(F.array_join(words, " "))


def terms(cleaned_text: Column | str) -> Column:
    """Extract candidate vocabulary terms from cleaned text, including duplicates."""
    return F.regexp_extract_all(F.lower(cleaned_text), F.lit(TERM_PATTERN), 0)


def split_cleaned_text(cleaned_text: Column | str) -> Column:
    """Split on spaces and drop empty tokens, for text that an earlier release may have cleaned."""
    return F.array_remove(F.split(cleaned_text, " "), "")


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, rf"\A{SPACE}+|(?<!{SPACE}){SPACE}+\z", "")


def message_key(text: Column | str) -> Column:
    """Return a 64-bit hexadecimal hash that is stable across processes and runs."""
    return F.substring(F.md5(text), 1, 16)
