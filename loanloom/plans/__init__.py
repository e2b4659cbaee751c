"""Business logic, implemented as DataFrame transformations.

Transformations are lazy, except for hot key detection and the connected components iterations, which run eagerly.
"""
