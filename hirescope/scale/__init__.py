"""Relational operators that are resistant to data skew.

The operators are domain-agnostic and return exact results: a hot key is pre-aggregated before the shuffle or
distributed across several tasks, never truncated.
"""
