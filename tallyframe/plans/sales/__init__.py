"""Web shop reports: revenue, customers and inventory."""
