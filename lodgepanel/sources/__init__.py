"""Readers and writers: survey tables, stage CSV folders and per-country exports."""
