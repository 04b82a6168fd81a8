"""Warehouse builders, reports, searches, audits and exports."""
