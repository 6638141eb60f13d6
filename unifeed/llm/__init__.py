"""Operators for preparing language-model training text: cleaning, filtering, matching, scoring and mixing."""
