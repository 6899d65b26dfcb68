"""Words, phrases and term vectors of status texts and profile locations."""
