"""Writers and load modes.

Stored tables are folders of immutable versions: a replace writes a new
version and readers take the newest committed one, an append adds a batch
folder.  Nothing already written is rewritten or removed.
"""
