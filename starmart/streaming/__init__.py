"""Streaming jobs that incrementally update tables as trip files arrive.

Each job processes the available files and then stops; rerun it to pick up new ones. Trip timestamps
can be off by years and duplicates can arrive months late, so no job uses a watermark. All state is
stored in tables partitioned so that a batch touches only its own days or months.
"""
