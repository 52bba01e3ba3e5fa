SELECT nullif(topic, '') AS topic, nullif(keyword, '') AS keyword FROM topic_keywords
