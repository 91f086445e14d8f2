SELECT * FROM ssr_rollup
