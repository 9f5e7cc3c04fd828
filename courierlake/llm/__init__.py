"""Preparation of training text: language, copies, leaks, secrets, mixing, shards, pages and chats."""
