"""Models trained on light curves and catalogs."""
