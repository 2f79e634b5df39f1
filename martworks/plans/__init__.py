"""Plans: the commerce models (staging, marts, history, reports) and the jobs that
build and publish them."""
