"""Data quality audits that find and explain rejected, missing or incorrect data in the sources and the warehouse."""
