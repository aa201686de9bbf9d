"""The daily refresh: builds the bronze panel, the two silver tables and their published copies from raw files."""
