"""Writers for text reports, quarantines and result tables."""
