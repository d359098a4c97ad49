"""Row selection, label tagging and column layout for the five yearly reports."""
