SELECT * FROM inference_log
