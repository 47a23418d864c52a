"""Training-data operators: filtering, de-duplication, mixing and token files.

Each module holds one operator with its own general interface; ``jobs`` holds
the runnable jobs of ``(spark, data_dir)`` over the landed ``documents``,
``benchmark``, ``embeddings``, ``pages``, ``labels`` and ``conversations``.
"""
