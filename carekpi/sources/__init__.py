"""Input readers and decoders: landed tables, workbook cells and CSV export lines."""
