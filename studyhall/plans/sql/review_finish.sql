SELECT * FROM (${recorded_reviews}) WHERE state <> 'Start'
