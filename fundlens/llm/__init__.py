"""Operators that prepare text, links, vectors and dialogues for training language models."""
