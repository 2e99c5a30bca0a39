"""Read-only analyses of sources, topics, the post table and the model."""
