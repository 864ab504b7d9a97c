"""DataFrame-to-DataFrame operators on bars: selection, catalogs, listings and derived series."""
