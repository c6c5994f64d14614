"""Writers of the released tables: ordered CSV text and saved tables."""
