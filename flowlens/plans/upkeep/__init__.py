"""History table maintenance: import, integrity audits, archiving and hot key detection."""
