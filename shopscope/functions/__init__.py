"""Column functions: text, XML, dates, type conversion, ids and JSON helpers."""
