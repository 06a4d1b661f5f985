"""Preparation of training text at corpus scale: extraction, language, repetition, mixing, tokens and search."""
