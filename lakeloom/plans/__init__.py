"""Plan execution utilities: caching and checkpointing, concurrent actions and plan inspection."""
