SELECT id, name, email, quota FROM user_metadata
