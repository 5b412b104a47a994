"""Find language partners.

Two different members are *candidates* for each other if each practises one of the other's native
languages. The number of such pairs grows quadratically for popular languages, so the jobs use
shortlists and counts per language pair instead of enumerating them.
"""
