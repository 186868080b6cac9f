${plans/recorded_reviews}
