SELECT * FROM ssr_flags
