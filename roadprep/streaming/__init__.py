"""The accident feed as a stream: cleaning, counting, upserting, applying stored state."""
