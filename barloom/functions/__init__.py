"""Column expressions for market time, symbols and vendor text formats, without Python UDFs."""
