"""Combine, label and explore laboratory measurements of wines."""
