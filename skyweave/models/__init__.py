"""Models trained on volunteer consensus."""
