"""Readers and writers: raw tables, archives, member files, staging files, manifests, JDBC."""
