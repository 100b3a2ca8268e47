"""Row-level cleaning, key generation and imputation of reports."""
