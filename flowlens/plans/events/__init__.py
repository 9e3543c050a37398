"""Task event feed processing: business key tracking, lifecycle replay and deduplicated storage."""
