"""Reading landed tables, workbook cells and files; saving and publishing tables."""
