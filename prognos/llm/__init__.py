"""Operators that prepare text, vectors and dialogues for training language
models. Nothing else in the library depends on this subpackage."""
