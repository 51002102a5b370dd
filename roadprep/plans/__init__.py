"""Stages of the preparation job and ready-to-run jobs over a tables folder."""
