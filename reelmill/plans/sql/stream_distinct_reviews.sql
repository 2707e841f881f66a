SELECT DISTINCT * FROM {{intact_messages}}
