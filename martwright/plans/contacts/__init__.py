"""Jobs on the raw employee contact log: weekly facts, reach and the contact network."""
