"""Reading and writing the landed data: tables, invoice files, SIM payloads, JSON and CSV."""
