"""Multi-step write jobs: loading and exporting files, applying calls and publishing reports.

Each job can be interrupted at any point and safely rerun. ``jobs`` runs them on a folder of tables.
"""
