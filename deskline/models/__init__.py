"""Ticket and call models. Each has a training step and an inference step that can be applied to new rows."""
