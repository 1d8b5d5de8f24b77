"""DataFrame-to-DataFrame transformations. They take no paths and never read the wall clock.

Most are lazy. Those that need hot key detection run an eager count when called; see :mod:`.skew`.
"""
