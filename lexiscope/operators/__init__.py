"""DataFrame operators: lexicons, matching, posts, trends, keywords, stores."""
