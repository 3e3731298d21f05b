"""Readers and writers: catalog tables, curated well lists, report files, event documents."""
