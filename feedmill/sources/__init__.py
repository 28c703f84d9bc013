"""Vendor feed definitions and file readers."""
