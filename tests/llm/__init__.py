"""Tests for the training-data operators. All texts, chats and credentials in them are synthetic."""
