"""Text-corpus operators: filtering, scanning, near-duplicate removal, decontamination and mixing.

Nothing else in the library depends on this package.
"""
