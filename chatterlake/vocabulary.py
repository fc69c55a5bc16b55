"""Allowed values for the categorical columns shared across tables."""

TIKTOK = "tiktok"
INSTAGRAM = "instagram"
PLATFORMS = (TIKTOK, INSTAGRAM)

ENTITY_TYPES = ("user", "post", "comment")

SENTIMENT_LABELS = ("positive", "neutral", "negative")
SENTIMENT_STRENGTHS = ("strong", "moderate", "weak")
UNSCORED = "unscored"
