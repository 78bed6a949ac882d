"""End-to-end batch jobs. Each reads its input, writes its output and is safe to rerun."""
