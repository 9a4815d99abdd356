SELECT * FROM topic_history
