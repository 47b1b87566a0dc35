"""Comment moderation against a set of banned words."""
