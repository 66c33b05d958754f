-- uses: page_transitions
SELECT from_page, arg_min(to_page, (-transitions, to_page)) AS next_page, max(transitions) / sum(transitions) AS share
FROM page_transitions GROUP BY 1
