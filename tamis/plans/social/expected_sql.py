"""DuckDB reference SQL for the feed, thread and post ranking jobs."""

_FEED = """
(SELECT user_from AS viewer, id AS post_id, user_id AS author, likes, post_date
 FROM (SELECT DISTINCT user_from, user_to FROM friendships) JOIN posts ON user_id = user_to
 WHERE parent_id IS NULL AND user_from IS NOT NULL)"""

FRIEND_FEED = f"SELECT * EXCLUDE (likes) FROM {_FEED}"

MOST_REPLIED_FEED = f"""
SELECT viewer,
       (row_number() OVER (PARTITION BY viewer ORDER BY replies DESC, post_id))::INT AS position,
       post_id, author, replies
FROM {_FEED}
JOIN (SELECT parent_id AS post_id, count(*) AS replies FROM posts GROUP BY 1) USING (post_id)
QUALIFY position <= 10
"""

MOST_LIKED_FEED = f"""
SELECT viewer, (row_number() OVER by_likes)::INT AS position, post_id, author, likes, post_date
FROM {_FEED}
WINDOW by_likes AS (PARTITION BY viewer ORDER BY likes DESC NULLS LAST, post_id)
QUALIFY position <= 10
"""

THREAD_SIZES = """
WITH RECURSIVE thread AS (
    SELECT id AS post_id, id, 0 AS steps FROM posts WHERE parent_id IS NULL
    UNION ALL
    SELECT post_id, posts.id, steps + 1 FROM thread JOIN posts ON parent_id = thread.id
)
SELECT post_id, count(*) FILTER (steps = 1) AS direct_replies, count(*) - 1 AS total_replies,
       max(steps) AS depth
FROM thread GROUP BY post_id
"""

POSTS_PRIORITY_SORT = """
SELECT id, is_priority,
       row_number() OVER (ORDER BY is_priority DESC, text NULLS FIRST, id) AS position
FROM (SELECT *, coalesce(text LIKE 'x%', false) AS is_priority FROM posts)
"""
