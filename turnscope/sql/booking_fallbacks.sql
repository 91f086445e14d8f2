SELECT * FROM fallbacks
