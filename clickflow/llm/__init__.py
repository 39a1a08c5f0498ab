"""Preparation of language-model training text: counting, cleaning, matching and packing documents."""
