"""Operators for preparing training text: cleaning, de-duplication, tokens and chat windows."""
