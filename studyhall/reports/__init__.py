"""Read-only reports on the school data, implemented as DataFrame transformations.

``jobs`` runs each report on a directory of tables, and ``sql/`` contains the equivalent SQL queries.
"""
