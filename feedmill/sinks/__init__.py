"""Writers for shared working directories, output tables and the document store."""
