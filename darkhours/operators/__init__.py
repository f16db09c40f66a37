"""DataFrame-to-DataFrame transformations. None of them modifies a stored table.

Most are lazy. Those that need group sizes up front, or that read a result twice, eagerly run small
jobs and may write to the session's shared directory.
"""
