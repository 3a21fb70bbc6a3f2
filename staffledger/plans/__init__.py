"""Batch jobs. Each commits to a warehouse atomically and is safe to rerun after an interruption."""
