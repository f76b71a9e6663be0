"""Writers: target table folders, text folders and JDBC tables."""
