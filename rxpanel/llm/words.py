"""Limits for the tables in which a task keeps the words that it has met."""

from __future__ import annotations

KNOWN_WORDS = 200_000  # words in a task's table before it keeps only those in use
LONG = 100  # characters from which a word isn't kept


def within_limit(known: dict, needed: set[str]) -> dict:
    """The table, or only its needed words once it has grown too large."""
    return known if len(known) <= KNOWN_WORDS else {w: known[w] for w in needed & known.keys()}


def forget_long(known: dict, new: set[str]) -> None:
    """Take long new words out of a table, so that its number of words bounds its size."""
    for word in new:
        if len(word) > LONG:
            del known[word]
